-- The data lines of every edition of the zone list, split into fields.
WITH lines AS (
    SELECT fetched_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_number
    FROM (SELECT fetched_at, regexp_extract_all(content, '[^\r\n]*[^\r\n ][^\r\n]*') AS texts FROM zone_files)
),
fields AS (
    SELECT fetched_at, line_number,
        [
            nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS field
    FROM lines
    WHERE line_number > 1
)
SELECT fetched_at, line_number, TRY_CAST(regexp_extract(field[1], '^[+-]?\d+\z') AS BIGINT) AS location_id,
    field[2] AS borough, field[3] AS zone, field[4] AS service_zone
FROM fields
