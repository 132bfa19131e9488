-- late movements
SELECT id, _offset, created_at, prior_max, (epoch_us(prior_max) - epoch_us(created_at)) AS lateness_us FROM (SELECT *, max(created_at) OVER (ORDER BY _offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM (SELECT DISTINCT ON (_offset) * FROM movement_changes)) WHERE __op IN ('c', 'r') AND created_at IS NOT NULL AND created_at < prior_max - INTERVAL 10 MINUTE;
