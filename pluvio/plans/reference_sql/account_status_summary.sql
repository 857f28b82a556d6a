-- Accounts by status code and state of the location text.
SELECT statuscode,
       CASE WHEN location IS NULL THEN 'null' WHEN location = '' THEN 'empty'
            WHEN regexp_full_match(location, '\s*') THEN 'blank' ELSE 'text' END AS location_state,
       count(*) AS accounts
FROM accounts GROUP BY ALL
