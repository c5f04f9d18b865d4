SELECT poll_id, city_id, polled_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN NOT json_exists(doc, '$.list[0]') THEN 'no_entry'
            WHEN poll_id NOT IN (SELECT poll_id FROM ${sound_entries} WHERE place = 1) THEN 'bad_entry'
            ELSE 'unknown_city' END AS reason
FROM ${parsed_polls}
WHERE poll_id NOT IN (SELECT poll_id FROM ${good_polls})
