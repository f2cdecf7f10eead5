WITH parsed AS (
    SELECT part_file, line_no, line,
           regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 1) AS term,
           regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 2) AS file_name,
           regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 3) AS value_text,
           CASE
               WHEN NOT contains(line, chr(9)) THEN 'no_tab'
               WHEN NOT regexp_matches(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z') THEN 'no_separator'
               WHEN regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 1) = ''
                 OR regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 2) = '' THEN 'empty_field'
               WHEN NOT regexp_matches(regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 3),
                                       '\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z') THEN 'bad_number'
           END AS reason
    FROM stored_postings
),
valid AS (
    SELECT part_file, line_no, term, file_name, CAST(value_text AS DOUBLE) AS value
    FROM parsed WHERE reason IS NULL
)
, pieces AS (SELECT unnest(string_split(lower('index report'), ' ')) AS term),
q AS (SELECT term, count(*) AS qtf FROM pieces WHERE term <> '' GROUP BY term)
SELECT file_name, sum(value * qtf) AS score FROM valid JOIN q USING (term) GROUP BY file_name
