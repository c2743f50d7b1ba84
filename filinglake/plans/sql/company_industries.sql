-- uses: submission_payloads
SELECT cik, payload ->> 'sic' AS industry FROM submission_payloads WHERE is_current AND industry != ''
