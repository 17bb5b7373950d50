"""Multi-step jobs that run in dependency order and can be stopped and resumed."""
