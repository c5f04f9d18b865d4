-- Each poll once, with its body as JSON if that is an object.
SELECT *, CASE WHEN TRY(json_type(body)) = 'OBJECT' THEN body::JSON END AS doc
FROM (SELECT DISTINCT * FROM api_responses) LEFT JOIN dim_city USING (city_id)
