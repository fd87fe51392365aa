"""Pack documents into training sequences using cutting-stock column generation."""
