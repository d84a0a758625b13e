-- The lines after each header, split into fields without their quotes.
WITH cut AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS pieces
    FROM csv_lines
    WHERE line_no > 1
)
SELECT
    file_name, line_no, dataset, line,
    [
        replace(regexp_extract(piece, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(piece, '^"(?:[^"]|"")*"?', '')
        FOR piece IN pieces IF line <> ''
    ] AS fields
FROM cut
