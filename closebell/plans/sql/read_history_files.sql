WITH files AS (
    SELECT file_id, ticker, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM history_files
    WHERE ticker IS NOT NULL
), lines AS (
    SELECT file_id, ticker, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
), split AS (
    SELECT *, [trim(regexp_replace(trim(cell, ' '), '^"(.*)"$', '\1'), ' ')
               FOR cell IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS cells
    FROM lines
), headers AS (
    SELECT file_id, [lower(cell) FOR cell IN cells] AS header FROM split WHERE line_no = 1
), parsed AS (
    SELECT file_id, line_no, ticker,
           try_cast(regexp_extract(cells[list_position(header, 'date')], '^\d{4}-\d{2}-\d{2}') AS DATE) AS date,
           try_cast(cells[list_position(header, 'close')] AS DOUBLE) AS close,
           try_cast(cells[list_position(header, 'volume')] AS DOUBLE) AS volume
    FROM split JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(cells) = len(header) AND list_contains(header, 'close')
)
SELECT file_id, line_no, ticker, date,
       CASE WHEN isfinite(close) THEN close END AS close, CASE WHEN isfinite(volume) THEN volume END AS volume
FROM parsed
WHERE date IS NOT NULL
