"""Energy balance, buy recommendations, and municipality and site reports."""
