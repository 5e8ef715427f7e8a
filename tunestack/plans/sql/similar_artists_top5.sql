WITH good AS (
  SELECT lower(artist) AS artist, fetched_at, response_id,
         json_extract_string(body, '$.similarartists.artist[*].name') AS names
  FROM similar_responses
  WHERE json_valid(body)
    AND json_type(json_extract(body, '$.similarartists.artist')) = 'ARRAY'
    AND json_array_length(json_extract(body, '$.similarartists.artist')) > 0
),
latest AS (
  SELECT artist, arg_max(names, (fetched_at, response_id)) AS names FROM good GROUP BY 1
)
SELECT artist, CAST(r AS INTEGER) AS rank, names[r] AS similar_artist
FROM (SELECT artist, names, unnest(generate_series(1, least(len(names), 5))) AS r FROM latest)
