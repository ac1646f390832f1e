-- Each user's surviving row in the full export, and in each day's export.
first_profiles AS (
    SELECT * FROM user_profiles WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_at DESC NULLS LAST, display_name DESC NULLS LAST, home_region DESC NULLS LAST,
                 segment DESC NULLS LAST, points DESC NULLS LAST, signup_day DESC NULLS LAST) = 1
),
daily_updates AS (
    SELECT * FROM profile_updates WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, export_day
        ORDER BY updated_at DESC NULLS LAST, segment DESC NULLS LAST, points DESC NULLS LAST) = 1
),
last_updates AS (
    SELECT * FROM daily_updates QUALIFY export_day = max(export_day) OVER (PARTITION BY user_id)
)
