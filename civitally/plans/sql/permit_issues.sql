-- One row for each time that a permit was really issued.
SELECT permit_id
FROM permit_events
WHERE is_complete AND NOT is_deleted AND lower(rtrim(event_name, ' ')) = 'permit issued'
