-- The stored plays with a readable time, with its instant in UTC and its hour as written.
SELECT *, TRY_CAST(played_at[12:13] AS INTEGER) AS hour
FROM (
    SELECT *, make_timestamp(epoch_us(TRY_CAST(played_at AS TIMESTAMPTZ))) AS instant
    FROM plays
    WHERE played_at NOT LIKE '0000%' AND regexp_full_match(
        played_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
)
WHERE instant IS NOT NULL
