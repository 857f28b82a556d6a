-- Non-blank profile locations with no geocoder result yet.
SELECT a.location, count(*) AS n_accounts
FROM accounts a
WHERE a.location IS NOT NULL AND NOT regexp_full_match(a.location, '\s*')
  AND NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.location = a.location AND g.data IS NOT NULL)
GROUP BY 1
