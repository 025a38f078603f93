"""Build and publish the sales fact, cost fact and date dimension."""
