"""The warehouse models as DataFrame plans: six silver tables and the star schema."""
