"""Models trained on moderator verdicts and message traffic to supplement block and word rules."""
