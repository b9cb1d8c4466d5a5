-- Invalid user documents with the first reason that applies.
SELECT id, username, fetched_at, reason FROM (
    SELECT id, username, fetched_at,
           CASE WHEN id IS NULL THEN 'missing_id'
                WHEN coalesce(length(username) > 100, false) OR coalesce(length(email) > 255, false)
                  OR coalesce(length(name.firstname) > 100, false) OR coalesce(length(name.lastname) > 100, false)
                  OR coalesce(length(phone) > 50, false) OR coalesce(length(address.city) > 100, false)
                  OR coalesce(length(address.street) > 255, false) OR coalesce(length(address.zipcode) > 20, false)
                THEN 'too_long' END AS reason
    FROM user_docs)
WHERE reason IS NOT NULL
