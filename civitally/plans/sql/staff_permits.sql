SELECT num, permit_number, ref_code, is_closed, expires_at, division, code AS m_s, submittal_type,
       filing_date, issued_at, days AS days_to_approve, permit_type
FROM {{issued_permits}}
JOIN {{permit_issues}} USING (permit_id)
WHERE route = 'staff' AND lower(rtrim(division, ' ')) = 'hdlc'
