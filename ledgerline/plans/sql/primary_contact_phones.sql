-- Customers beside their primary contact's phone.
SELECT c.customer_id, c.customer_name AS company, c.phone_number AS customer_phone, p.phone_number AS contact_phone,
       CASE WHEN c.phone_number = p.phone_number THEN 'Yes' ELSE 'No' END AS is_same
FROM customer_accounts c JOIN people p ON p.person_id = c.primary_contact_person_id
