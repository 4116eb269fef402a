WITH RECURSIVE r AS (
 SELECT DISTINCT id_type, id_number, trim(id_number, ' ') number, birth_date, sex FROM memberships WHERE id_number IS NOT NULL),
links AS (
 SELECT DISTINCT a.id_type, a.id_number, b.id_type other_type, b.id_number other_number FROM r a JOIN r b USING (number, birth_date, sex)),
reached AS (
 SELECT DISTINCT id_type, id_number, id_type AS other_type, id_number AS other_number FROM r
 UNION
 SELECT reached.id_type, reached.id_number, links.other_type, links.other_number
 FROM reached JOIN links ON reached.other_type = links.id_type AND reached.other_number = links.id_number)
SELECT id_type, id_number, MIN((other_number, other_type))[2] AS person_id_type, MIN((other_number, other_type))[1] AS person_id_number, COUNT(*) AS identities
FROM reached GROUP BY id_type, id_number
