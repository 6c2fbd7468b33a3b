SELECT session_id, user_id,
       CASE WHEN contains(referrer_url, '://') THEN lower(regexp_extract(referrer_url, '://([^/?#]*)', 1)) END
           AS referrer_host,
       CASE WHEN coalesce(referrer_url, '') = '' THEN 'direct' WHEN referrer_host <> '' THEN 'referral'
            ELSE 'invalid' END AS channel
FROM web_sessions
