"""Skew-tolerant DataFrame operators that are independent of the CRM and ERP schemas."""
