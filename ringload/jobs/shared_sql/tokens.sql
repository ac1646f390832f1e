-- From token_keys(key_hex), the key's bytes in hex, to tokens(key_hex, token).
-- 18446744073709551616 is 2^64; the other constants are those of MurmurHash3 x64-128.
numbered_keys AS MATERIALIZED (
    SELECT key_hex, row_number() OVER () AS key_no, length(key_hex) // 2 AS key_length
    FROM (SELECT DISTINCT key_hex FROM token_keys WHERE length(key_hex) BETWEEN 2 AND 131070)
),
key_bytes AS (
    SELECT key_no, place, ('0x' || digits)::INT::UHUGEINT AS byte, place >= key_length // 16 * 16 AS in_tail
    FROM (SELECT key_no, key_length, unnest(range(key_length)) AS place,
                 unnest(regexp_extract_all(key_hex, '..')) AS digits
          FROM numbered_keys)
),
key_words AS (
    SELECT key_no, in_tail, place // 8 AS word_no, word_no % 2 AS lane,
           bit_xor(((byte + if(in_tail AND byte > 127, 18446744073709551360, 0)::UHUGEINT)
                    << (8 * (place % 8))::UHUGEINT) % 18446744073709551616::UHUGEINT) AS word
    FROM key_bytes GROUP BY ALL
),
scrambled_words AS (
    SELECT key_no, in_tail, word_no, lane,
           18446744073709551616::UHUGEINT AS modulus,
           [9782798678568883157, 5545529020109919103]::UHUGEINT[] AS multipliers,
           word * multipliers[lane + 1] % modulus AS product,
           product << [31, 33][lane + 1]::UHUGEINT AS shifted,
           (shifted % modulus + shifted // modulus) * multipliers[2 - lane] % modulus AS scrambled
    FROM key_words
),
absorbed_keys AS (
    SELECT key_no,
           list_reduce(
               list({a: scrambled, b: [1390208809, 944331445][lane + 1]::UHUGEINT, bits: [27, 31][lane + 1]::UHUGEINT}
                    ORDER BY word_no) FILTER (NOT in_tail),
               lambda state, word: {
                   a: state.b,
                   b: (((xor(state.a, word.a) << word.bits) + (xor(state.a, word.a) >> (64 - word.bits)) + state.b)
                       * 5 + word.b) % 18446744073709551616::UHUGEINT,
                   bits: word.bits},
               {a: 0::UHUGEINT, b: 0::UHUGEINT, bits: 0::UHUGEINT}) AS state,
           coalesce(max(scrambled) FILTER (in_tail AND lane = 0), 0) AS first_tail,
           coalesce(max(scrambled) FILTER (in_tail AND lane = 1), 0) AS second_tail
    FROM scrambled_words GROUP BY key_no
),
key_lanes AS (
    SELECT key_hex, unnest([first + second, first + second + second]) AS lane
    FROM (SELECT key_hex,
                 xor(xor(coalesce(state.a, 0), first_tail), key_length::UHUGEINT) AS first,
                 xor(xor(coalesce(state.b, 0), second_tail), key_length::UHUGEINT) AS second
          FROM absorbed_keys JOIN numbered_keys USING (key_no))
),
final_lanes AS (
    SELECT key_hex, 18446744073709551616::UHUGEINT AS modulus, lane % modulus AS start,
           xor(start, start >> 33) * 18397679294719823053::UHUGEINT % modulus AS once,
           xor(once, once >> 33) * 14181476777654086739::UHUGEINT % modulus AS twice,
           xor(twice, twice >> 33)::HUGEINT AS mixed
    FROM key_lanes
),
tokens AS (
    SELECT key_hex, if(signed = -9223372036854775808, 9223372036854775807, signed)::BIGINT AS token
    FROM (SELECT key_hex, (sum(mixed) + 9223372036854775808) % 18446744073709551616 - 9223372036854775808 AS signed
          FROM final_lanes GROUP BY key_hex)
)
