SELECT campaign_id, title, state, placement FROM ad_campaigns WHERE state IN ('CAMPAIGN_STATE_RUNNING', 'CAMPAIGN_STATE_STOPPED')
