"""Account risk scoring based on sent transactions."""
