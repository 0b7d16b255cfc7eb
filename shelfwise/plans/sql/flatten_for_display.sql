SELECT campaign_id, title, state, array_to_string(placement, ', ') AS placement_text, budget FROM ad_campaigns
