SELECT report_id, position, campaign_id, sku, money_spent FROM template_ad_rows
WHERE campaign_id IS NULL OR lower(CAST(campaign_id AS VARCHAR)) NOT IN ('5000000001')
