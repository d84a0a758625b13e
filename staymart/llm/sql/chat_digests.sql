WITH said AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
-- A turn takes its markers, and one more character for each backslash and control string that it holds.
measured AS (
    SELECT
        *,
        if(role IN ('system', 'user', 'assistant'), text, role || ' ' || text) AS content,
        CASE role WHEN 'system' THEN 11 WHEN 'user' THEN 13 WHEN 'assistant' THEN 11 ELSE 18 END
            + length(content)
            + len(regexp_extract_all(content, '\\|</?s>|\[(/?(SYS|INST|ROLE)|REPLY|SAYS)\]')) AS turn_chars
    FROM said
),
placed AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        length('<s>') + sum(turn_chars) OVER (in_order ROWS UNBOUNDED PRECEDING) AS example_chars,
        role = 'assistant' OR lead(role) OVER in_order IS NULL AS ends_example
    FROM measured
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT
    conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
    (sum(example_chars) FILTER (ends_example))::BIGINT AS formatted_chars
FROM placed
GROUP BY conv_id
