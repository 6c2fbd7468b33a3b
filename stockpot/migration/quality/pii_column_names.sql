-- uses: current_assets
WITH names AS (
    SELECT project_key, asset_id, generate_subscripts(source_columns, 1)::INT AS ordinal,
           unnest(source_columns).name AS column_name
    FROM current_assets
    WHERE asset_type = 'dataset'
),
tested AS (
    SELECT *, regexp_replace(replace(column_name, '_', ' '), '([a-z])([A-Z])', '\1 \2', 'g') AS spaced,
           '(?is)(^|[^\pL\pN_])(' || unnest([
               'ssn', 'social.?security', 'email', 'phone', 'address', 'date.?of.?birth|dob', 'credit.?card',
               'passport', 'driver.?licence|driver.?license', 'national.?id', 'tax.?id', 'iban'
           ]) || ')($|[^\pL\pN_])' AS pattern,
           unnest([
               'SSN', 'Social Security', 'Email', 'Phone', 'Address', 'Date of Birth', 'Credit Card',
               'Passport', 'Driver License', 'National ID', 'Tax ID', 'IBAN'
           ]) AS kind,
           unnest(range(12)) AS priority
    FROM (SELECT DISTINCT column_name FROM names)
),
labels AS (
    SELECT column_name, arg_min(kind, priority) FILTER (regexp_matches(spaced, pattern)) AS label,
           arg_min(kind, priority) FILTER (regexp_matches(column_name, pattern)) AS strict_label
    FROM tested
    GROUP BY column_name
)
SELECT * FROM names JOIN labels USING (column_name) WHERE coalesce(label, strict_label) IS NOT NULL
