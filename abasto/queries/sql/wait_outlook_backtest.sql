-- The waits as they stood on twelve earlier days, their curves then, and what happened next.
-- uses: line_waits
WITH replayed AS (
    SELECT stage, line_type, made_on, coalesce(until <= made_on, false) AS was_over,
        if(was_over, until, made_on) - since AS days,
        coalesce(until <= made_on + 30, false)::INTEGER AS outcome
    FROM line_waits
    JOIN (SELECT DATE '2024-01-01' - ago::INTEGER AS made_on FROM range(30, 361, 30) origins(ago))
        ON since <= made_on
), curves AS (
    SELECT *, product(1 - ends / at_risk) OVER up_to AS share
    FROM (
        SELECT stage, line_type, made_on, days, count(*) FILTER (was_over) AS ends,
            sum(count(*)) OVER (PARTITION BY stage, line_type, made_on ORDER BY days DESC) AS at_risk
        FROM replayed
        GROUP BY stage, line_type, made_on, days
    )
    WINDOW up_to AS (PARTITION BY stage, line_type, made_on ORDER BY days)
), chances AS (
    SELECT stage, line_type, made_on, reached.days, 1 - min(later.share / reached.share) AS chance
    FROM curves reached
    JOIN curves later USING (stage, line_type, made_on)
    WHERE later.days BETWEEN reached.days AND reached.days + 30
    GROUP BY ALL
)
SELECT stage, line_type, made_on, count(*) AS n_open, sum(chance) AS expected_done,
    sqrt(sum(chance * (1 - chance))) AS std_dev, sum(outcome)::BIGINT AS n_done,
    avg((outcome - chance) ** 2) AS brier_score,
    1 - brier_score / nullif(var_pop(outcome), 0) AS skill
FROM replayed
JOIN chances USING (stage, line_type, made_on, days)
WHERE NOT was_over
GROUP BY stage, line_type, made_on
