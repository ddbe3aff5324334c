WITH seen AS (
  SELECT DISTINCT campaign_id, user_id FROM impressions WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
  SELECT campaign_id, count(*) AS users FROM seen GROUP BY campaign_id
), shared AS (
  SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id GROUP BY ALL
)
SELECT campaign_a, campaign_b, a.users AS users_a, b.users AS users_b, shared_users, shared_users / (a.users + b.users - shared_users) AS overlap
FROM shared JOIN sizes a ON a.campaign_id = campaign_a JOIN sizes b ON b.campaign_id = campaign_b
