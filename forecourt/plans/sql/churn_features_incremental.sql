-- Batch by batch, the table ends where a rebuild from the whole history would.
-- uses: churn_features
SELECT * FROM churn_features
