SELECT booking_id, corp_id, status, updated_at FROM stay_ledger
WHERE booking_id IS NULL OR booking_id NOT IN (SELECT booking_id FROM blocked_bookings WHERE booking_id IS NOT NULL)
