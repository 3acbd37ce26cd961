-- Each staff member's name and job title.
SELECT DISTINCT s.personnel_id, p.name, p.surname, s.job_title
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM staff) s ON p.person_id = s.personnel_id
