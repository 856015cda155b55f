SELECT row_count AS final_clean_rows, ratio_percent AS clean_data_percent
FROM ${acceptance_ratios}
WHERE category = 'final'
