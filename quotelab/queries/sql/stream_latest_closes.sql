WITH newest AS (
    SELECT *
    FROM quote_feed
    WHERE seance IS NOT NULL AND code IS NOT NULL AND isfinite(cloture) AND cloture > 0
    QUALIFY row_number() OVER (PARTITION BY seance, code ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT code, seance, cloture, lag(seance) OVER series AS previous_seance,
       lag(cloture) OVER series AS previous_close
FROM newest
WINDOW series AS (PARTITION BY code ORDER BY seance)
QUALIFY lead(seance) OVER series IS NULL
