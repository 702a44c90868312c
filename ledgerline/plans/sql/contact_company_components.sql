-- Companies grouped into components linked by shared contact persons (smallest person id as component id).
WITH RECURSIVE links AS (
  SELECT 'customer' AS kind, customer_id AS company_id, primary_contact_person_id AS p1, alternate_contact_person_id AS p2 FROM customer_accounts
  UNION ALL
  SELECT 'supplier', supplier_id, primary_contact_person_id, alternate_contact_person_id FROM supplier_accounts
), contacts AS (
  SELECT kind, company_id, p1 AS person_id FROM links WHERE p1 IS NOT NULL
  UNION SELECT kind, company_id, p2 FROM links WHERE p2 IS NOT NULL
), edges AS (
  SELECT p1 AS a, p2 AS b FROM links WHERE p1 IS NOT NULL AND p2 IS NOT NULL
  UNION SELECT p2, p1 FROM links WHERE p1 IS NOT NULL AND p2 IS NOT NULL
  UNION SELECT person_id, person_id FROM contacts
), reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
), comp AS (
  SELECT a AS person_id, min(b) AS component_id FROM reach GROUP BY a
), company_comp AS (
  SELECT c.kind, c.company_id, min(p.component_id) AS component_id FROM contacts c JOIN comp p USING (person_id) GROUP BY 1, 2
), companies AS (
  SELECT DISTINCT kind, company_id FROM links
), labelled AS (
  SELECT k.kind, k.company_id, cc.component_id FROM companies k LEFT JOIN company_comp cc USING (kind, company_id)
), persons AS (
  SELECT component_id, count(*) AS persons FROM comp GROUP BY 1
), sizes AS (
  SELECT component_id, count(*) AS companies FROM labelled WHERE component_id IS NOT NULL GROUP BY 1
)
SELECT l.kind, l.company_id, l.component_id, CAST(coalesce(p.persons, 0) AS BIGINT) AS persons,
       CAST(coalesce(s.companies, 1) AS BIGINT) AS companies
FROM labelled l LEFT JOIN persons p USING (component_id) LEFT JOIN sizes s USING (component_id)
