"""Model explainability at the portfolio and individual policy level."""
