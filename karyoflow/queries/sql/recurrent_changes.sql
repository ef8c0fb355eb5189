SELECT target_id, count(DISTINCT case_id) AS n_cases,
    count(DISTINCT case_id) FILTER (centered_log_r > 0.3) AS n_gain,
    count(DISTINCT case_id) FILTER (centered_log_r < -0.3) AS n_loss,
    n_gain / n_cases AS gain_share, n_loss / n_cases AS loss_share
FROM target_points
GROUP BY target_id
