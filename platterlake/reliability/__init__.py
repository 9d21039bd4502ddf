"""Drive reliability analysis: failure rates, contributing conditions and early warning signs."""
