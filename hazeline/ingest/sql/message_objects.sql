-- Each message with its payload as JSON, or null unless that is one UTF-8 JSON object.
SELECT *, CASE WHEN json_type(TRY(decode(payload)::JSON)) = 'OBJECT' THEN TRY(decode(payload)::JSON) END AS doc
FROM reading_messages
