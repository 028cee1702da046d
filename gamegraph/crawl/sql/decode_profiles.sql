SELECT * FROM answered_profiles
