-- needs: template_loaded
SELECT report_id, position, fday AS day FROM template_filled WHERE report_id IN (SELECT report_id FROM template_ad_rows GROUP BY report_id HAVING count(date) = 0)
