-- Nested user documents as flat rows.
SELECT id AS user_id, username, email, name.firstname AS first_name, name.lastname AS last_name, phone,
       address.city AS address_city, address.street AS address_street, address.zipcode AS address_zipcode,
       fetched_at
FROM user_docs
