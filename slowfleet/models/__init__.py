"""Models fitted with Spark ML on the fleet's workload."""
