-- Which staff member delivers which service.
SELECT DISTINCT ss.service_id, ss.personnel_id, s.name AS service_name, p.name, p.surname,
       st.job_title
FROM staff_services ss JOIN staff st ON ss.personnel_id = st.personnel_id
JOIN persons p ON p.person_id = ss.personnel_id
JOIN services s ON s.service_id = ss.service_id
