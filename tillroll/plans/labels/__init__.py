"""Label mapping maintenance: rules that business users edit, and suggestions for unmapped labels."""
