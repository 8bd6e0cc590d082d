-- The registered topics: route, site field, and all fields with the id first and times starred.
SELECT topic, route, site_field,
       string_split(replace(listed, '*', ''), ' ') AS fields,
       fields[1] AS id_field,
       regexp_extract_all(listed, '(\w+)\*', 1) AS time_fields
FROM (VALUES
    ('dbo.Patient_Details', 'clinical', 'LocationID',
     'PatientMasterID PatientID PatientName DOB Gender PatLocationID PatLocationName CreateDate* '
     || 'ModifiedDate* LocationID IsSync'),
    ('dbo.Orders', 'clinical', 'LocationID',
     'OrderID PatientMasterID BarcodeNo BarcodeNoID TestCode Sampletype SampleTypeID '
     || 'Samplecollectiontime* DbStatus CreatedDate* ModifiedDate* LocationID IsSync'),
    ('dbo.Test_Parameters', 'clinical', 'LocationID',
     'ResultID OrderID PatientMasterID MacDataGuid ParameterCode TestCode Result ResultType '
     || 'DbStatus CreatedDate* ResultReceivedDate* ResultUpdateDate* ModifiedDate* MachineFID '
     || 'LocationID IsSync InstrumentId'),
    ('dbo.UtilityException', 'clinical', 'LocationID',
     'ID MessageString ErrorCode Timestamp* MachineFID BarcodeNo ModifiedDate* LocationID IsSync'),
    ('dbo.LocationMaster', 'clinical', 'LocationID',
     'LocationID LocationName CreateDate* ModifiedDate* CenterId IsSync'),
    ('dbo.ProductAuth_Table', 'clinical', 'LocationID',
     'AuthID AuthKey CreateDate* ModifiedDate* ExpTime MacID MachineName LocationID IsSync'),
    ('dbo.Users', 'clinical', 'LocationID',
     'id firstName lastName email phoneNumber location role userName confirmUserName password '
     || 'confirmPassword createdDate* modifiedDate* IsDeleted IsActive LocationID IsSync'),
    ('dbo.ExtTestCodeConfiguration', 'clinical', 'LocationID',
     'ID LISParamId LISParamName IsDeleted CreateDate* ModifiedDate* LocationID IsSync'),
    ('dbo.KafkaBrokerStatus', 'clinical', 'LocationID',
     'ID LocationID logType issync created_at* updated_at* IsRunning'),
    ('dbo.LogException', 'device', 'LocationID',
     'ID MachineFID MessageString Timestamp* LogType ErrorCode ModifiedDate* LocationID IsSync'),
    ('dbo.Machine', 'device', 'LocationID',
     'ID MachineName LocationID CategoryID ConnectionMode QCStatus CreateDate* ModifiedDate* '
     || 'IsSync InstrumentId IsDeleted'),
    ('dbo.AppVersionLog', 'device', 'CenterId',
     'Id InstallationVersionNumber InstallationSystemName UserName InstrumentName LocationName '
     || 'CenterId LogDate* BuildVersion BuildDate IsSync'),
    ('dbo.MachineMapping', 'device', 'LocationID',
     'Id MachineFId ConfigMachineDataFID ParameterFId pFrom pTo TestParamFID Expression '
     || 'DecimalPlaces CheckField test postfix SampleType IsDeleted CreateDate* ModifiedDate* '
     || 'TestFID LocationID IsSync'),
    ('dbo.QCIntegrationTable', 'qc', 'LocationId',
     'QCID SenderName DateTimeofResult LotID ControlLevel QCBottleNo ActionCode SampleType '
     || 'Parameter Dilution ResultValue Unit ReferenceRange Flags RerunFlags OperatorID Comment1 '
     || 'Comment2 MachineFid InstrumentID LocationId Dbstatus CreatedDate Modifieddate IsSync')
) AS tables(topic, route, site_field, listed)
