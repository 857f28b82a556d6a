-- Every login and key violation of the accounts table.
SELECT id, 'login' AS field, 'login_null' AS problem FROM accounts WHERE login IS NULL
UNION ALL SELECT id, 'login', 'login_too_long' FROM accounts WHERE length(login) > 200
UNION ALL SELECT id, 'login', 'login_duplicate' FROM accounts
    WHERE login IN (SELECT login FROM accounts WHERE login IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT id, 'id', 'duplicate_id' FROM accounts
    WHERE id IN (SELECT id FROM accounts WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
