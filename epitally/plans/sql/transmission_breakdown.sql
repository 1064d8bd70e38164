-- Patients by transmission category, per state and per district.
-- uses: upsert_current_patients
SELECT 'state' AS level, detectedstate, NULL AS detecteddistrict, typeoftransmission, count(*) AS patients
FROM upsert_current_patients
GROUP BY ALL
UNION ALL
SELECT 'district', detectedstate, detecteddistrict, typeoftransmission, count(*)
FROM upsert_current_patients
GROUP BY ALL
