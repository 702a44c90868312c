-- New consecutive keys above 3261 in order of person_id.
SELECT person_id, 3261 + row_number() OVER (ORDER BY person_id) AS new_person_id FROM people
