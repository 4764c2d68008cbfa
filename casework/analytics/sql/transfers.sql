SELECT DISTINCT * FROM chain_of_custody
