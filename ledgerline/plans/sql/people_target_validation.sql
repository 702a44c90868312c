-- Every violation of the migrated-people target's key, not-null and length rules.
SELECT DISTINCT person_id, rule FROM (
  SELECT person_id, 'duplicate_key' AS rule FROM people GROUP BY person_id HAVING count(*) > 1
  UNION ALL SELECT person_id, 'full_name_null' FROM people WHERE full_name IS NULL
  UNION ALL SELECT person_id, 'full_name_too_long' FROM people WHERE length(full_name) > 50
  UNION ALL SELECT person_id, 'preferred_name_null' FROM people WHERE preferred_name IS NULL
  UNION ALL SELECT person_id, 'preferred_name_too_long' FROM people WHERE length(preferred_name) > 101
  UNION ALL SELECT person_id, 'logon_name_too_long' FROM people WHERE length(logon_name) > 50
  UNION ALL SELECT person_id, 'phone_too_long' FROM people WHERE length(phone_number) > 20
  UNION ALL SELECT person_id, 'fax_too_long' FROM people WHERE length(fax_number) > 20
  UNION ALL SELECT person_id, 'email_too_long' FROM people WHERE length(email_address) > 256
)
