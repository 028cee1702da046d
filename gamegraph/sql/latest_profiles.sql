-- The last row of each stored username.
SELECT * FROM profile_rows QUALIFY profile_seq = max(profile_seq) OVER (PARTITION BY username)
