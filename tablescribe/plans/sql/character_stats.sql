SELECT campaign, spelling AS character_key, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign) AS spotlight, count(DISTINCT session_id) AS sessions,
       count(roll) FILTER (roll_type = 'attack') AS attack_rolls, avg(roll) FILTER (roll_type = 'attack') AS mean_attack,
       coalesce(sum(roll) FILTER (roll_type = 'damage'), 0)::BIGINT AS damage_total
FROM {{stored}} WHERE spelling IS NOT NULL GROUP BY campaign, spelling
