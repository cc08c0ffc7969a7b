-- uses: cost_model
FROM cost_model
