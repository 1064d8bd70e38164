-- Patients by the state and status of their latest record.
-- uses: upsert_current_patients
SELECT detectedstate, currentstatus, count(*) AS patients FROM upsert_current_patients GROUP BY ALL
