"""End-to-end plans: the recommender, the batch text job, and the table queries."""
