"""The star schema: cleaning, churn features, the four standard reports and their audit."""
