"""Domain model: feeds, checkpoints, loss reasons, business rules and service levels."""
