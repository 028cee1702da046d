-- The players table with the country code and the registration time in UTC.
SELECT * REPLACE (joined AT TIME ZONE 'UTC' AS joined), string_split(country, '/')[-1] AS code
FROM players
