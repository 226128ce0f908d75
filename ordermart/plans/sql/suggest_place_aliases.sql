-- DuckDB measures edit distance in bytes, so each pair is first respelled in one-byte letters.
WITH known AS (
    SELECT DISTINCT province, city FROM (${cleaned_cities}) WHERE province || city IS NOT NULL
),
strange AS (
    SELECT province, city, count(DISTINCT sub_order_id) AS lines
    FROM (${correct_places}) ANTI JOIN known USING (province, city)
    WHERE province || city IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT s.province, s.city, k.province AS suggested_province, k.city AS suggested_city,
           regexp_extract_all(s.province || s.city, '(?s).') AS given,
           regexp_extract_all(k.province || k.city, '(?s).') AS listed
    FROM strange s
    JOIN known k ON abs(length(s.province || s.city) - length(k.province || k.city)) <= 2
),
measured AS (
    SELECT * EXCLUDE (given, listed), levenshtein(
        array_to_string([chr(list_position(given || listed, c)) FOR c IN given], ''),
        array_to_string([chr(list_position(given || listed, c)) FOR c IN listed], '')
    )::INTEGER AS distance
    FROM pairs
),
nearest AS (
    FROM measured
    WHERE distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY province, city ORDER BY distance, suggested_province, suggested_city
    ) = 1
)
FROM strange LEFT JOIN nearest USING (province, city)
