"""DuckDB SQL for selecting the best boosting round. Trained models are tested on held-out error."""

SELECT_BEST_ROUND = """
WITH RECURSIVE trials AS (
    SELECT trial_id, count(DISTINCT fold)::INT AS n_folds FROM cv_curves GROUP BY trial_id
), losses AS (
    SELECT trial_id, boost_round, avg(l2 ORDER BY l2) AS loss
    FROM (
        SELECT trial_id, boost_round, fold, min(l2) AS l2 FROM cv_curves
        WHERE isfinite(l2) AND boost_round BETWEEN 1 AND 5000 GROUP BY ALL
    ) JOIN trials USING (trial_id)
    GROUP BY trial_id, boost_round, n_folds HAVING count(*) = n_folds
), bests AS (
    SELECT trial_id, min(boost_round) AS boost_round, arg_min(loss, boost_round) AS loss
    FROM losses GROUP BY trial_id
    UNION ALL
    SELECT trial_id, min(l.boost_round), arg_min(l.loss, l.boost_round)
    FROM bests b JOIN losses l USING (trial_id)
    WHERE l.loss < b.loss AND l.boost_round BETWEEN b.boost_round + 1 AND b.boost_round + 50
    GROUP BY trial_id
)
SELECT trial_id, n_folds, max(boost_round) AS best_iteration, min(loss) AS score
FROM trials LEFT JOIN bests USING (trial_id) GROUP BY trial_id, n_folds
"""
