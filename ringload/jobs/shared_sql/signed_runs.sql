-- Every run with its description and signature.
run_doubles AS (
    SELECT value, CASE
        WHEN isnan(value) THEN '"NaN"'
        WHEN isinf(value) THEN if(value > 0, '"Infinity"', '"-Infinity"')
        WHEN value = 0 OR (abs(value) >= 0.001 AND abs(value) < 1e7) THEN value::VARCHAR
        ELSE regexp_replace(regexp_replace(shortest, '^(-?\d)e', '\1.0e'), 'e\+?(-?)0*', 'E\1')
    END AS spelling
    FROM (SELECT value, list_filter(list_transform(range(17), lambda digits: printf('%.' || digits || 'e', value)),
                                    lambda text: text::DOUBLE = value)[1] AS shortest
          FROM (SELECT alpha AS value FROM als_runs UNION SELECT reg_param FROM als_runs))
),
described_runs AS (
    SELECT als_runs.*,
           '{"alpha":' || alphas.spelling || ',"implicitPrefs":' || implicit_prefs
           || ',"itemBlocks":' || item_blocks || ',"itemCol":' || to_json(item_col)::VARCHAR
           || ',"maxIter":' || max_iter || ',"rank":' || factor_rank
           || ',"ratingCol":' || to_json(rating_col)::VARCHAR || ',"regParam":' || regs.spelling
           || ',"userBlocks":' || user_blocks || ',"userCol":' || to_json(user_col)::VARCHAR || '}' AS description
    FROM als_runs
    JOIN run_doubles alphas ON alphas.value = alpha
    JOIN run_doubles regs ON regs.value = reg_param
),
description_hashes AS (
    SELECT description,
           list_reduce(
               flatten(list_transform(
                   list_transform(regexp_extract_all(description, '(?s).'), lambda letter: unicode(letter)::BIGINT),
                   lambda code: if(code < 65536, [code], [55296 + (code - 65536) // 1024, 56320 + code % 1024]))),
               lambda total, unit: (31 * total + unit) % 4294967296) AS unsigned
    FROM (SELECT DISTINCT description FROM described_runs)
),
signed_runs AS (
    SELECT described_runs.*,
           CASE WHEN unsigned = 2147483648 THEN -unsigned ELSE least(unsigned, 4294967296 - unsigned) END::VARCHAR
               AS signature
    FROM described_runs JOIN description_hashes USING (description)
)
