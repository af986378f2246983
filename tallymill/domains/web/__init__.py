"""E-commerce clickstream analytics: traffic, product funnels, visits, campaigns and a purchase model."""
