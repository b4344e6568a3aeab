-- uses: procurement_report
SELECT * FROM procurement_report
