-- People with every company they are primary or alternate contact for; customers of category 1 left out.
WITH links AS (
  SELECT primary_contact_person_id AS person_id, supplier_name AS company_name, phone_number AS company_phone, fax_number AS company_fax FROM supplier_accounts
  UNION SELECT alternate_contact_person_id, supplier_name, phone_number, fax_number FROM supplier_accounts
  UNION SELECT primary_contact_person_id, customer_name, phone_number, fax_number FROM customer_accounts WHERE customer_category_id <> 1
  UNION SELECT alternate_contact_person_id, customer_name, phone_number, fax_number FROM customer_accounts WHERE customer_category_id <> 1
)
SELECT p.person_id, p.full_name, l.company_name, p.phone_number AS person_phone, p.fax_number AS person_fax, l.company_phone, l.company_fax
FROM people p LEFT JOIN (SELECT * FROM links WHERE person_id IS NOT NULL) l ON l.person_id = p.person_id
